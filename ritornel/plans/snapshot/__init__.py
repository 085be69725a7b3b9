"""Convert the services' popularity payloads into readings and aggregate the readings by day."""
