"""Column expressions for parsing, date arithmetic and risk scoring. All of them run in the JVM."""
