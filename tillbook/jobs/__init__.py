"""Restartable batch jobs that validate rows and publish new versions of stored tables."""
