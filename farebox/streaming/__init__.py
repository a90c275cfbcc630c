"""Ride message streams: the message log, decoding, event-time windows and sinks."""
