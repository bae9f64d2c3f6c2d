"""Column expressions shared by the jobs; all of them evaluate inside the JVM."""
