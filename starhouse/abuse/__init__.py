"""Rating manipulation detection: vote bursts, lockstep voting and anomalous accounts."""
