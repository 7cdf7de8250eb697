"""Models trained on the shop's historical data.

Each model is saved to the output folder and reloaded for scoring. Where there is a cutoff, later
data does not leak into the model or its scores; later orders only evaluate it, in a JSON report.
"""
