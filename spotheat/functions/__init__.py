"""Column expressions that use only Spark built-ins, so they run entirely in the JVM."""
