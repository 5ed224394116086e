"""Column expressions shared by the operators. All are built-in Spark expressions, so they stay in
the JVM and inside whole-stage code generation."""
