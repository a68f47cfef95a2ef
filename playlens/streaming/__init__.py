"""Structured Streaming: late-request filtering, request serving, running counts, producers and monitors."""
