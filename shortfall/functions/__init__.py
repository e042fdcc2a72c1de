"""Column expressions that parse raw cell values into typed values. All of them run natively in the JVM."""
