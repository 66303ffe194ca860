"""Raw vehicle telemetry: event messages, the sensor store and the media metadata store."""
