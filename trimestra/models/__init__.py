"""Models trained on expense history: forecasting, category prediction and peer clustering."""
