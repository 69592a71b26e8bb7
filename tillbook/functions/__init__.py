"""Column expressions and calendar arithmetic. Nothing here reads data or starts a Spark job."""
