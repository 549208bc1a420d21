"""Payment scoring and account segmentation models."""
