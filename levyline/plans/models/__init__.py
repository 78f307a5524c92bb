"""Jobs for approximate statistics, machine learning and forecasting."""
