"""Machine learning models, using MLlib where available and otherwise NumPy applied per partition or group."""
