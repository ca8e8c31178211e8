"""Composed batch jobs: collector, producer, dashboard views, audits,
weather and airport views, replay and the risk model."""
