"""Column-level building blocks: each function returns a Spark ``Column`` that stays JVM-side."""
