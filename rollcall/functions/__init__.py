"""Column expressions. Every function here returns a ``Column`` and stays JVM-side."""
