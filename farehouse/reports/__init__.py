"""Planning metrics computed from the warehouse tables."""
