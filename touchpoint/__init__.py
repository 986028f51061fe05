"""Marketing attribution and player analytics for app and web games, on Apache Spark."""
