"""Fare, trip duration, tip and demand models trained on valid trips."""
