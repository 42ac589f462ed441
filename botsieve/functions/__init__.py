"""Column expressions, all composed of built-in functions so that they run inside the JVM."""
