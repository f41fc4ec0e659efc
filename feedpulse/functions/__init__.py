"""Column expressions shared by the operators. All run inside the JVM except
the p-value helpers, which are Arrow-batched pandas UDFs over summary rows."""
