"""Column expressions and supporting constants. All expressions use Spark built-in functions and run in the JVM."""
