SELECT zone, active_drivers FROM supply
