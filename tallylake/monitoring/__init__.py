"""Operational reports on the Kafka topic, job runs and storage."""
