"""Record routing, user subscriptions and value transformations for device topics."""
