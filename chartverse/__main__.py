from chartverse.cli import main

main()
