"""Graph queries expressed as DataFrame plans."""
