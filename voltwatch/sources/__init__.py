"""Readers for the warehouse tables and raw messages, and the job sinks."""
