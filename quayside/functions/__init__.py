"""Column expressions that implement the parsing rules. All of them run inside the JVM."""
