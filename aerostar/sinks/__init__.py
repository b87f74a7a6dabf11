"""Writers: lake objects and exports with safe replacement, appends and JDBC tables."""
