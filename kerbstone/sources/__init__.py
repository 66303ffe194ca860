"""Data sources and sinks: input tables, persisted tables, exports, Kafka and JDBC."""
