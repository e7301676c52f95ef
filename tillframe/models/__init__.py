"""Predictive models for campaign response, returns, sales and store site selection."""
