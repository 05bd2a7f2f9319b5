"""Load plans: jobs that write warehouse tables and publish them batch by batch."""
