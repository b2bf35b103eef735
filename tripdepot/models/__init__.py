"""Baseline models of a normal load, used to detect anomalies in new loads."""
