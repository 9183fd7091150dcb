"""Source exports, the warehouse store, the JDBC copy and the JSON sink."""
