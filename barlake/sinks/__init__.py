"""Writers: lake zones, versioned datasets, the star tables, the warehouse, JDBC."""
