"""Column expressions for text, time, labels, JSON payloads and polarity. All run inside the JVM."""
