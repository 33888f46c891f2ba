"""Column expressions shared by the jobs. All use built-in functions that run inside the JVM."""
