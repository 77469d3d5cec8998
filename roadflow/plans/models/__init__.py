"""Models trained on observations: forecasting, imputation, road type clustering and incident detection."""
