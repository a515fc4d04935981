"""The bank warehouse models and the runnable jobs built from the operators."""
