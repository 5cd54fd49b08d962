"""Column expressions for JSON values, timestamps, money and text. All run natively in the JVM."""
