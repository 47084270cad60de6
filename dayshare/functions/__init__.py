"""Column expressions. All use Spark built-in functions only, so they run entirely in the JVM."""
