"""Column expressions shared by sources, operators and jobs (all JVM-side)."""
