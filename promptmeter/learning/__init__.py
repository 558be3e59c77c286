"""Models trained on the logs. Functions that take a cutoff train only on earlier data and hold out the rest."""
