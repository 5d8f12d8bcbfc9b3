"""Pipelines that span multiple layers, intended to be run by a scheduler."""
