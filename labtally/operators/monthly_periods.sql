-- The periods of the monthly type.
SELECT reportperiod.* FROM reportperiod JOIN periodtype USING (periodtypeid) WHERE name = 'Monthly'
