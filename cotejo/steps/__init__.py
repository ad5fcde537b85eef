"""Views of individual audit steps across all loads, for tracing how a line's result was derived."""
