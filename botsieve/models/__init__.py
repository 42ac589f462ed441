"""Behavioural models for detecting bots that request counts alone cannot identify."""
