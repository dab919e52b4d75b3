"""Job settings, their validation, and the DataFrame plans built from them."""
