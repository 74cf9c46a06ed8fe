"""Column expressions on flight records. All of them run in the JVM."""
