"""The staging layer and the four marts that features, models and reports are built on."""
