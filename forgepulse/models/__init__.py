"""Models trained on the event history, each returned with an evaluation report."""
