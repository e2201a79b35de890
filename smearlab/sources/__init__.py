"""Readers for the lab's tables and image directories, and writers for job outputs."""
