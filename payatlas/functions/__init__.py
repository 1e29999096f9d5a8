"""Column expressions: text, dates, money, scores and labels. All run inside the JVM."""
