"""Models trained on app data: item classification, price imputation, spend forecasting, churn and segmentation."""
