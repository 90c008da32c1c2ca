"""Column expressions shared by the operators and jobs. All of them run inside the JVM."""
