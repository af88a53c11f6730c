"""Column expressions shared by the plans. All use built-in Spark functions and run in the JVM."""
