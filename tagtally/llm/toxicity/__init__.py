"""Document toxicity classification using an SVM with a subsequence string kernel."""
