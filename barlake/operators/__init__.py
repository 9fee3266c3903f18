"""DataFrame -> DataFrame operators.

Operators are pure functions of DataFrames plus plain parameters; none reads a
clock or a session setting, so the same inputs always give the same rows.
Picking "the first" or "the last" row of a key is always done with an explicit
order column (``seq``, ``batch_id``, ``run_date``) through ``min_by``/``max_by``
or ``min``/``max`` of a struct: these aggregate map-side before the shuffle, so
a key holding a large share of the rows never lands whole on one task.
"""
