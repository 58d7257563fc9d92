"""Column expressions. Everything here is evaluated in the JVM."""
