"""Readers that turn raw tables and text exports into graph inputs."""
