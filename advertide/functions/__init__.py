"""Domain-specific column expressions. All of them run natively in the JVM."""
