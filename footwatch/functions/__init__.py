"""Column expressions shared by the operators. All run in the JVM, with no Python UDFs."""
