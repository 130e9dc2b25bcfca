"""Column expressions for money, timestamps and text. All of them run inside the JVM."""
