"""Entry points that refresh a whole layer or group of tables in dependency order."""
