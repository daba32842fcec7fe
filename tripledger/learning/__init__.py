"""Models of typical trip and zone behavior, trained on the ledger to tune and complement the rules."""
